from tablefit.cli import main

main()
